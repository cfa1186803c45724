"""Column expressions: feature sets, verdicts, risk tiers and Unicode-aware text helpers."""
