"""Sources: databases, REST APIs, remote files, CSV folders, landing files."""
