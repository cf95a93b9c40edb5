"""Views and summaries for analysts and dashboards, and the jobs that publish them."""
