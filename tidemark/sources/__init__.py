"""Inputs and outputs: raw table schemas, landed payload parsing, holdings and table writers."""
