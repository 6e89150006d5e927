"""Reusable audit, repair, duplicate, review and estimation operators over DataFrames."""
