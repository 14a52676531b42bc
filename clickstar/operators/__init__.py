"""DataFrame-to-DataFrame operators: cleaning, keys, the star, questions and audits."""
