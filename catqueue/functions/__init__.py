"""Column expressions: identifiers, titles, dates and MARC record fields."""
