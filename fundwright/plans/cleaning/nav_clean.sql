SELECT amfi_code, nav_date, nav, ingest_seq FROM nav_versions WHERE nav > 0
