"""DataFrame-to-DataFrame operators: staging, cohorts, marts, estimators, projection and checks."""
