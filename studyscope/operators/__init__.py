"""DataFrame operators: cleaning, checks, features, statistics, distributions, tests and the classifier."""
