-- uses: episodes
SELECT * EXCLUDE (schema_name) FROM episodes
