"""DataFrame-to-DataFrame jobs. Operators never create a session or read paths of their own."""
