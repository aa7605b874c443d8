"""Transform raw accounts, deals and properties into numeric features."""
