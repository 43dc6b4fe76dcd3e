"""Plain Python reference implementations that compute each job's expected output row by row.

They share no logic with the library. Each function takes the input tables as lists of dicts.
"""
