"""Identity resolution: link accounts and marketplace buyers that belong to the same customer."""
