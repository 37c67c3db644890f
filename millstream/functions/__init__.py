"""Column-expression builders: time parsing, JSON value coercion, number text, tokenising."""
