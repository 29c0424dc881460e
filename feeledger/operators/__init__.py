"""DataFrame operators of the fee ledger: parse and validate, fee terms, dedup, joins,
money arithmetic and keyed sinks."""
