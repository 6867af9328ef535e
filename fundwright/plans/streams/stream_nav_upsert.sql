SELECT amfi_code, nav_date, if(v.nav > 0, v.nav, NULL) AS nav, v.nav <= 0 AS withdrawn, ingest_seq, versions
FROM nav_versions v
