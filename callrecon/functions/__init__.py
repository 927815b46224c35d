"""Column -> Column cleaning rules.

Every function here returns a native Spark expression, so the rules run
inside whole-stage code generation with no Python evaluation.
"""
