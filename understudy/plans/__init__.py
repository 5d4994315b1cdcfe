"""Batch jobs: each reads its inputs, runs operators, stores the results in a warehouse and logs the run."""
