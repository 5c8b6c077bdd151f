"""DataFrame operators over inventories, folder tables and duplicate reports.

Modules:

* :mod:`~fsledger.operators.filters` - row filters (sized, populated, excluded trees)
* :mod:`~fsledger.operators.usage` - totals, file types, devices, size classes, quantiles
* :mod:`~fsledger.operators.owners` - id-to-name resolution and per-owner reports
* :mod:`~fsledger.operators.duplicates` - likely duplicates and reclaimable space
* :mod:`~fsledger.operators.folders` - folder table, hotspots, age histogram
* :mod:`~fsledger.operators.history` - rescans, current folders, stored imports
* :mod:`~fsledger.operators.audit` - repeats, inode clashes, orphans, rule checks
* :mod:`~fsledger.operators.tree` - walks along parent links
* :mod:`~fsledger.operators.crawls` - the crawl drop folder and its import log
* :mod:`~fsledger.operators.trees` - archivable trees and exposed files, by path
* :mod:`~fsledger.operators.changes` - what changed between the last two crawls
* :mod:`~fsledger.operators.archiving` - versions of files and what to archive
* :mod:`~fsledger.operators.batches` - files in batches for copying
* :mod:`~fsledger.operators.growth` - forecasts and unusual growth
* :mod:`~fsledger.operators.lookup` - id-to-name joins and ranked tops
"""
