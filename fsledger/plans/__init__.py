"""Jobs over a folder of inventory tables.

* :mod:`~fsledger.plans.reports` - report jobs returning one DataFrame each
* :mod:`~fsledger.plans.stored` - jobs that also store tables and CSV reports
* :mod:`~fsledger.plans.commands` - the total, file-types, duplicates and import commands
* :mod:`~fsledger.plans.imports` - appends and restartable per-file imports
* :mod:`~fsledger.plans.tables` - readers for the tables of one folder
"""
