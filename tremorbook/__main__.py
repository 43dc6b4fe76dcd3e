from tremorbook.cli import main

main()
