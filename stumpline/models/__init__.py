"""The data model as pure transformations: feed rows, staging, facts, marts and data tests."""
