"""Reports on the stored scores, which are rounded to four decimal places."""
