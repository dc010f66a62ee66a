"""Silver table analytics that complement the gold tables. NaN and infinite measures are treated as null."""
