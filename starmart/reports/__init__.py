"""Reports on hours, leave, headcount, pay and the organisation."""
