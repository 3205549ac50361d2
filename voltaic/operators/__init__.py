"""Operators: ``DataFrame -> DataFrame`` functions grouped by layer.

* ``ingest``   - load reports over bronze, the vehicle dimension and deliveries
* ``quality``  - per-file checks, dropout runs and the scorecard
* ``sessions`` - dedup, cleaning, sessionization and session summaries
* ``energy``   - battery energy, efficiency and temperature bands
* ``reports``  - chart datasets
* ``serving``  - the session fact table
"""
