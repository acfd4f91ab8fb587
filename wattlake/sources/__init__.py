"""Readers and writers for input tables, the price store, the bronze layer and exports."""
