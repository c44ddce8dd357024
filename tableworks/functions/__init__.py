"""Column-level functions: date parsing, number formats, text normalisation and stemming."""
