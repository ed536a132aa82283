"""Column expressions: coercion, arithmetic, calendar features, risk bands and record formats."""
