"""DataFrame operators: relational steps, cohorts, profiles, recommender,
links and graphs, text features, and model preparation."""
