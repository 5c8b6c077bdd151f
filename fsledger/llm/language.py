"""Language identification by cross-parsing with suffix automata.

A suffix automaton of labelled text accepts exactly what occurs in it.  Reading
a document through one gives its longest phrases that the language's sample
holds, one after the other.  The better the sample's language fits, the longer
the phrases are and the fewer are needed.  Their number is divided by what the
language's own texts of this length need; the language with the smallest ratio
wins.

A text in none of the languages has a smallest ratio too.  So its short parts are
compared, one by one, with parts of each language's own texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fsledger.llm.common import stored

UNKNOWN = "und"
#: Phrases also end after so many bytes, so that all blocks of many texts are read side by side.
BLOCK = 512
#: Bytes of a part, about a sentence; a block holds a whole number of them.
PART = 64
#: So many bytes of text are read at once.
AT_ONCE = 1 << 22
NO_LETTERS = bytes(c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in range(256))


def letters(text: str | None) -> bytes:
    """Small letters in UTF-8, with one space for whatever stands between them in ASCII."""
    return b" ".join((text or "").lower().encode("utf-8", "replace").translate(NO_LETTERS).split())


def suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """By state, the next state by byte; state 0 is the start, and every path from it occurs in ``sample``."""
    follow, link, longest = [{}], [-1], [0]
    last = 0
    for byte in sample:
        new = len(follow)
        follow.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        at, last = last, new
        while at >= 0 and byte not in follow[at]:
            follow[at][byte] = new
            at = link[at]
        if at >= 0:
            target = follow[at][byte]
            if longest[at] + 1 == longest[target]:
                link[new] = target
            else:
                copy = len(follow)
                follow.append(dict(follow[target]))
                link.append(link[target])
                longest.append(longest[at] + 1)
                link[target] = link[new] = copy
                while at >= 0 and follow[at].get(byte) == target:
                    follow[at][byte] = copy
                    at = link[at]
    return follow


@dataclass
class PhraseTable:
    """An automaton for reading many texts at once.

    ``steps[state * width + code]`` holds the next state's row and, in its two
    lowest bits, how many phrases end with this step.  Code 0 ends a text.
    """

    codes: np.ndarray
    width: int
    steps: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> PhraseTable:
        follow = suffix_automaton(sample)
        known = sorted(set(sample))
        codes = np.full(256, len(known) + 1, np.uint8)  # the last code: not in the sample
        codes[known] = np.arange(1, len(known) + 1)
        width = len(known) + 2
        start = np.zeros(width, np.int64)
        start[-1] = 1  # an unknown byte is a phrase of its own
        for byte, state in follow[0].items():
            start[codes[byte]] = state * width << 2
        steps = np.tile(start + 1, (len(follow), 1))  # no way on: the phrase ends, the next one begins
        steps[0] = start
        rows = np.repeat(np.arange(len(follow)), [len(f) for f in follow])
        steps[rows, codes[[b for f in follow for b in f]]] = np.array([s for f in follow for s in f.values()], np.int64) * width << 2
        return cls(codes, width, steps.astype(np.int32).ravel())

    def phrases(self, blocks: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """Phrases of each column of ``blocks`` (bytes), by the part they end in; ``inside`` says which bytes are text."""
        coded = np.where(inside, self.codes[blocks], 0)
        state, found = np.zeros(blocks.shape[1], np.int32), np.zeros((BLOCK // PART, blocks.shape[1]), np.int32)
        for at, row in enumerate((*coded, 0)):
            step = self.steps[state + row]
            found[max(at - 1, 0) // PART] += step & 3
            state = step >> 2
        return found


@dataclass
class LanguageModel:
    """By language, its phrase table, the phrases its own texts need for a byte, and the most that a part of them may need."""

    tables: dict[str, PhraseTable]
    usual: dict[str, float]
    most: dict[str, float]

    @classmethod
    def fit(cls, texts: dict[str, list[bytes]], sample_bytes: int, usual_parts: float = 0.95, margin: float = 1.4) -> LanguageModel:
        """Every second text goes into the automaton, up to ``sample_bytes``; the others show what is usual.

        A single text is halved for this.  ``most`` is ``margin`` times what the share ``usual_parts`` of the others' parts keeps to.
        """
        model = cls({}, {}, {})
        for lang, own in sorted(texts.items()):
            if len(own) == 1:
                own = [own[0][: -(-len(own[0]) // 2)], own[0][len(own[0]) // 2 :]]
            model.tables[lang] = PhraseTable.of(b" ".join(own[::2])[:sample_bytes])
            _, size, found = count_by_part(own[1::2], [model.tables[lang]])
            model.usual[lang] = max(found.sum() / max(1, size.sum()), 1e-9)
            whole = size == size.max(initial=0)
            model.most[lang] = margin * float(np.quantile((found[whole, 0] - 1) / size[whole], usual_parts))
        return model

    def compared(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """By text and language, its phrases as a multiple of the usual number; and by text, the share
        of it whose parts need no more phrases than parts of some language may.

        One phrase more is allowed, as the end of a part cuts one off: this matters in very short texts.
        """
        owner, size, found = count_by_part(texts, list(self.tables.values()))
        whole = np.maximum(np.fromiter(map(len, texts), float, len(texts)), 1)
        known = (found - 1 <= size[:, None] * np.array(list(self.most.values())) + 1e-9).any(axis=1)
        ratios = sum_by_text(owner, found, len(texts)) / whole[:, None] / np.array(list(self.usual.values()))
        return ratios, np.bincount(owner, size * known, len(texts)) / whole


def count_by_part(texts: list[bytes], tables: list[PhraseTable]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every part: the number of its text, its bytes, and by table how many phrases end in it."""
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    blocks = -(-size // BLOCK)
    owner = np.repeat(np.arange(len(texts)), blocks)
    out = np.zeros((len(owner), BLOCK // PART, len(tables)), np.int32)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    filled = np.minimum(size[owner] - nth * BLOCK, BLOCK)
    start = np.repeat(np.cumsum(size) - size, blocks) + nth * BLOCK
    joined = np.frombuffer(b"".join(texts) + bytes(BLOCK), np.uint8)
    for at in range(0, len(owner), AT_ONCE // BLOCK):
        some = slice(at, at + AT_ONCE // BLOCK)
        places = np.arange(int(filled[some].max(initial=0)))[:, None]
        read, inside = joined[start[some] + places], places < filled[some]
        for i, table in enumerate(tables):
            out[some, :, i] = table.phrases(read, inside).T
    parts = np.clip(filled[:, None] - np.arange(0, BLOCK, PART), 0, PART)
    used = parts > 0
    return np.repeat(owner, used.sum(axis=1)), parts[used], out[used]


def sum_by_text(owner: np.ndarray, found: np.ndarray, texts: int) -> np.ndarray:
    out = np.zeros((texts, found.shape[1]), np.int64)
    np.add.at(out, owner, found)
    return out


def count_phrases(texts: list[bytes], tables: list[PhraseTable]) -> np.ndarray:
    """By text and table, how many phrases the whole text needs."""
    owner, _, found = count_by_part(texts, tables)
    return sum_by_text(owner, found, len(texts))


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_texts: int = 120, sample_bytes: int = 30_000) -> LanguageModel:
    """A model from at most ``sample_texts`` different texts of each language in ``labelled``.

    This bounds what the driver gathers; which texts are taken depends only on
    their content.  Of each, at most the first twice ``sample_bytes`` characters
    are read.  Rows without a text or language teach nothing, repeated texts
    count once, and an empty table gives a model that knows no language.
    """
    known = labelled.where(F.col(lang).isNotNull() & (F.col(text) != ""))
    hashed = known.select(F.col(lang).alias("lang"), F.xxhash64(text).alias("hash"), F.substring(text, 1, 2 * sample_bytes).alias("text"))
    # The lowest hashes are taken.  A limit that leaves some four times as many keeps a frequent language from filling a task.
    limits = hashed.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts"))
    low = (F.col("hash").cast("double") + 2.0**63) / 2.0**64 * F.col("texts") <= 4 * sample_texts
    order = Window.partitionBy("lang").orderBy("hash")
    few = hashed.select("lang", "hash").join(stored(limits, "texts-by-language"), "lang").where(low).select("lang", "hash").distinct()
    chosen = few.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= sample_texts)
    rows = hashed.join(F.broadcast(chosen), ["lang", "hash"])  # at most sample_texts for each language
    samples = rows.groupBy("lang", "hash").agg(F.min("text").alias("text"))
    texts: dict[str, list[bytes]] = {}
    for row in sorted(samples.collect(), key=lambda r: (r["lang"], r["hash"])):
        if found := letters(row["text"]):
            texts.setdefault(row["lang"], []).append(found)
    return LanguageModel.fit(texts, sample_bytes)


def identified(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``documents`` with a struct ``language`` of ``lang``, ``score``, ``ratio`` and ``known``, in place of any column of that name.

    ``score`` is how much fewer phrases (0 to 1) the language needs than the
    second best.  ``ratio`` is 1 for usual texts of the language and higher for
    others.  ``known`` is the share of the text that reads like any of the
    learned languages: near 1 also where a text mixes them, near 0 for a text
    in none of them.  A null text, or one without a letter, is ``und`` with
    score and share 0 and no ratio, as is every text where nothing was learned.
    Repeated rows get equal results, and an empty table gives an empty one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    names = [*model.tables, UNKNOWN]

    def compared(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ratios by text and language, -1 where there is no letter; and known shares.  Texts are unpacked a few at a time."""
        out, shares, found, size = [np.zeros((0, len(names) - 1))], [np.zeros(0)], [], 0
        for i, value in enumerate(texts, 1):
            text_ = value.as_py()
            found.append(letters(text_) if text_ and any(map(str.isalpha, text_)) else b"")
            size += len(found[-1])
            if size > AT_ONCE or i == len(texts):
                ratios, known = shared.value.compared(found) if len(names) > 1 else (np.zeros((len(found), 0)), np.zeros(len(found)))
                out.append(np.where([[not f] for f in found], -1, ratios))
                shares.append(known)
                found, size = [], 0
        return np.concatenate(out), np.concatenate(shares)

    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ratios, known = compared(batch)
            ranked = np.sort(np.concatenate([ratios, np.full((len(batch), 2), np.inf)], axis=1), axis=1)
            none = (ranked[:, 0] < 0) | np.isinf(ranked[:, 0])
            best = np.where(none, len(names) - 1, ratios.argmin(axis=1) if ratios.shape[1] else 0)
            with np.errstate(invalid="ignore", divide="ignore"):
                score = np.where(none, 0.0, 1 - ranked[:, 0] / ranked[:, 1])
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()).take(pa.array(best)), pa.array(score), pa.array(ranked[:, 0], mask=none), pa.array(known)],
                ["lang", "score", "ratio", "known"],
            )

    # Called nondeterministic, so that a later filter doesn't have every text read twice.
    found = F.arrow_udf(identify, "lang string, score double, ratio double, known double").asNondeterministic()
    return documents.withColumn("language", found(F.col(text)))
