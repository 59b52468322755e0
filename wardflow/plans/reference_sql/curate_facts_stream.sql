{curate_facts}
