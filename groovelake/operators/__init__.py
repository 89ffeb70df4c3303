"""Generic DataFrame operators: profiles, reference checks, sampling, graphs, comparison, sketches."""
