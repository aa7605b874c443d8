SELECT * EXCLUDE (consultant, master_servicer, loan_servicing) FROM accounts
