-- uses: day_documents
SELECT * FROM day_documents
