"""DataFrame-to-DataFrame operators: dictionaries, encoding, profiling, validation,
splitting, scoring, exact top-k recommendation, ALS training, graph components and the
rating change feed."""
