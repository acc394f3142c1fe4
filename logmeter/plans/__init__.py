"""Whole jobs and the named reports, each a function of a session and a tables folder."""
