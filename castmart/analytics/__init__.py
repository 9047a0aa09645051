"""Reports on the star schema. Results are unaffected by duplicate loads of a day's facts."""
