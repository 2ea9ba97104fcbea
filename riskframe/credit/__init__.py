"""Credit-card domain logic: account schemas, codes, business rules and reports."""
