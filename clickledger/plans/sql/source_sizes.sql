-- uses: load_raw_sources
SELECT * FROM load_raw_sources WHERE source IN ('checkouts', 'web_sessions')
