"""DataFrame operators: cleaning, profiling, rating statistics, word counts, sampling, models."""
