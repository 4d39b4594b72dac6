"""Warehouse jobs: landing, bronze, silver, gold, and the nightly pipeline that orchestrates them."""
