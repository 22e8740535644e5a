-- uses: staged_ledger
SELECT * FROM staged_ledger
