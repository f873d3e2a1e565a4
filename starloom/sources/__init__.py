"""Reading extracts, storing tables and exporting them to a relational database."""
