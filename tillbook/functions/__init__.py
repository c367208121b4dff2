"""Column-expression helpers shared by the operators: calendar periods,
keyword matching and text normalization, money formats, id assignment."""
