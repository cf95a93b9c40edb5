from icelane.cli import main

main()
