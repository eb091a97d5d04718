"""DataFrame operators: joins, filters, routing, classification and reports."""
