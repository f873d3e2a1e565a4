"""DataFrame -> DataFrame steps of the warehouse and its reports."""
