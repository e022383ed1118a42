"""Operations for preparing language-model training data: token storage and counting, text
encoding, near-duplicate links, benchmark decontamination, fingerprints, language and quality
decisions, licence scans and web-archive revisits.

Every job takes and returns DataFrames. A convenience form ``<job>_at(spark, table_folder)``
reads ``<table_folder>/<table>.parquet``. Nothing outside this package imports it.
"""
