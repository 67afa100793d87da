"""Jobs and named queries built from the operators over a landing folder."""
