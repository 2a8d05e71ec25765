"""Reports built on the marts: dashboard pages, rankings, trends, totals and estimates."""
