"""Multi-step jobs: maintained tables, reports and models built from the operators."""
