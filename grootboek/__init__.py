"""A Spark engine for household ledgers and budgets.

Bank exports and statement text become normalised transactions, new
transactions are categorised from similar past ones, a versioned ledger and
year-scoped category periods are kept, and reports compare spending with the
monthly budget. Every table carries ``ledger_id`` so one job serves many
households.
"""
