"""Column expressions: keys, dates, day masks, set signatures, arithmetic and display formats."""
