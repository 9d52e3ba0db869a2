"""DataFrame operators. Each takes and returns a DataFrame, works on batch
and streaming input alike unless it says otherwise, and is built from native
Spark SQL expressions."""
