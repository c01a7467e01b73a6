"""Column expressions for JSON payloads, labels, tokenization and UTC timestamps."""
