"""Reports over decoded events. Each report takes DataFrames and returns a DataFrame."""
