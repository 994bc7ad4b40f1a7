"""Table operators: record parsing and validation, merge, file lifecycle, quantiles."""
