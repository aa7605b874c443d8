-- Every account row that some job encodes: as exported, as changed, and after the changes are merged.
-- `row_id` is the change for a changed row, and the account otherwise.
-- uses: upsert_accounts
SELECT 'exported' AS origin, id_accs AS row_id, * FROM accounts
UNION ALL BY NAME
SELECT DISTINCT 'changed' AS origin, change_id AS row_id, * FROM account_changes WHERE NOT deleted
UNION ALL BY NAME
SELECT 'merged' AS origin, id_accs AS row_id, * FROM upsert_accounts
