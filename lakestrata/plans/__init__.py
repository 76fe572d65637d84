"""End-to-end jobs: each reads inputs, runs operators and stores tables in their layers."""
