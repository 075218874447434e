"""Models of match outcomes and player values, built on MLlib."""
