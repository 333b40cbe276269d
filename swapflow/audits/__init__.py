"""Data quality audits of the inputs: late arrivals, join matches, slices and price coverage."""
