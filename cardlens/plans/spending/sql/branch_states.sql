SELECT branch_code, min(branch_state) AS branch_state FROM bank_branches GROUP BY branch_code
