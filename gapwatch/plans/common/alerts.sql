-- uses: deciding
SELECT * FROM deciding WHERE alert_status IS NOT NULL
