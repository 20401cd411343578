SELECT * FROM {{full_journal_refresh}}
