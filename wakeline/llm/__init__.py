"""Operators that prepare text corpora for language-model training.

Each operator reads only the columns listed in its docstring, so extra columns never collide with
internal ones. Reports have one row per input row, and filters return the input columns unchanged.
"""
