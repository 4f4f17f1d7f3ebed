"""DataFrame-to-DataFrame operators: reports, views, business functions,
validation and table maintenance."""
