"""The four register cleaning jobs, composed from the operators, and cross-register reports."""
