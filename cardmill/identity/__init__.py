"""Identity resolution for accounts and persons."""
