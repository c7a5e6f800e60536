"""Generic DataFrame operators, independent of the receivables domain."""
