"""Positions, lots and profit of a share portfolio under last-in, first-out (LIFO) accounting."""
